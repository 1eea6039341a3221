"""Quality rules based on word statistics and a sequence model for boilerplate detection."""
