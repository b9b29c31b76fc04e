"""Reports built on the Silver and Gold layers: customer value, retention, sales and discounts."""
