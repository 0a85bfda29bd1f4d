"""Writers for the report targets: files, JDBC, columnar, wide-column, document, graph, key-value."""
