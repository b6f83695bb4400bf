"""Pipeline stages from the station list to the history table, and shared operators for reports."""
