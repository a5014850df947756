"""Column expressions (tokenizing, positional CSV fields, rendering) built only
from Spark's JVM-side functions, so they stay inside whole-stage codegen."""
