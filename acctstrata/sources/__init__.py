"""Reading landed extracts and delivery logs, and writing accounts and reports."""
