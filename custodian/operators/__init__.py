"""DataFrame operators: generators, marts, catalog records, governance datasets and reports."""
