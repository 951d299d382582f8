"""Row-level column expressions for business rules and calculations."""
