"""Service traffic and latency metrics, computed from scraped counters."""
