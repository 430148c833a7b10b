"""Read-only analytical reports over the warehouse's star schema."""
