"""Forecast generation, request serving and evaluation."""
