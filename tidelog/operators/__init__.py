"""Record operators: stateless transforms, aggregates, tables, folds, windows."""
