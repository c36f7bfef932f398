"""End-to-end plans: loads, report bookkeeping and run status."""
