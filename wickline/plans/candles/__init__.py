"""Candle pipelines, from provider API pages to the raw, clean, merged, archive and serving layers."""
