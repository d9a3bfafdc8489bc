"""Writers for reports and for tables that jobs keep up to date."""
