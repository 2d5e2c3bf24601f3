"""DataFrame operators: staging, cleaning, star schema, checks and reports."""
