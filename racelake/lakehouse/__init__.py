"""The medallion lakehouse: raw files as bronze, cleaned tables as silver, and a gold star schema."""
