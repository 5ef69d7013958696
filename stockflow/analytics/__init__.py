"""Growth, turnover, industry and wage indicators published alongside the panel."""
