"""DataFrame -> DataFrame operators of the warehouse and its analyses."""
