"""DataFrame-to-DataFrame operators: filters, active-device counts, map grids, quality reports."""
