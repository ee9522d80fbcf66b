"""DataFrame-to-DataFrame operators: parsing, filters, reports and analyses."""
