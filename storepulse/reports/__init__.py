"""Reports on sales and device failures. Inputs are silver orders unless otherwise noted."""
