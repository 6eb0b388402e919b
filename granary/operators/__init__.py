"""DataFrame-to-DataFrame steps: selection, table changes, run lifecycle, reports and transfers."""
