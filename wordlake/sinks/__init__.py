"""Writers: snapshot tables, partitioned base table, CSV landing."""
