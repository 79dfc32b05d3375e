"""Order processing from request to ledger: validation, pricing, limits and fills. Orders are never submitted."""
