"""Code generation workaround that keeps wide projections fast regardless of session config."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_codegen(value: Column | str) -> Column:
    """Wrap ``value`` in a no-op that excludes its projection from whole-stage code generation.

    Spark fuses adjacent projections into one Java method, and the JVM does not JIT-compile methods
    larger than 8,000 bytes. A few dozen derived columns can reach that limit and run several times
    slower. A projection containing a lambda is instead generated separately, as small methods.
    """
    return F.transform(F.array(value), lambda x: x)[0]
