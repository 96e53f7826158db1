"""Sources: landed panel tables, feed pages, the classification and SQL."""
