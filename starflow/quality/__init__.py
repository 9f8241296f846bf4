"""Data quality audits for raw deliveries, staging and the star schema, and repairs for unmatched plays."""
