"""Input data quality audits and reports on correction results."""
