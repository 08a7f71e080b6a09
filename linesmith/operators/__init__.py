"""Generic DataFrame operators: joins, ranking, ordering, keyed tables, sketches and user extensions."""
