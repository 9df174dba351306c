"""Writers that commit atomically and are safe to retry."""
