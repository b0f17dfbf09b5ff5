"""Hospital stays across all deliveries, with later records superseding earlier ones."""
