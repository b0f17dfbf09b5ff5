"""Hospital admission deliveries: validate, deduplicate, enrich, re-audit and publish."""
