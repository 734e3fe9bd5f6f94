"""Multi-step plans: loading, backfill runs, published views, table refreshes and merges."""
