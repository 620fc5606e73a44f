"""Row-level transformations as Spark SQL expressions that support whole-stage codegen."""
