"""Reading and writing data: curated tables, the raw landing area, CSV and JDBC."""
