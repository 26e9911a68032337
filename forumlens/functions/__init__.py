"""Column functions built from pyspark.sql.functions (all JVM-side, inside whole-stage codegen)."""
