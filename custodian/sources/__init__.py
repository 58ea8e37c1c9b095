"""Reading governance and business tables, input contracts and the table store."""
