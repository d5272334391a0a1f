"""The warehouse reporting layer: the nine views, the dashboard, the order browser and lookups."""
