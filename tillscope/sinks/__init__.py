"""Writers for overwritten data lake directories, warehouse tables and incremental tables."""
