"""Plans: import runs (batch, dry run, preview, rerun) and the sinks they write."""
