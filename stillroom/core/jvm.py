"""Java UDFs for the few loops that neither Spark nor NumPy can express.

Source files are compiled on first use with Spark's bundled Janino compiler, so no build step is needed.
"""

import weakref
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from stillroom.core.runtime import write_shared_archive
from stillroom.functions import sql


class JavaFunctions:
    """Java UDFs from one packaged source file. ``functions`` maps each SQL name to (class name, return type)."""

    def __init__(
        self, package: str, source: str, functions: Mapping[str, tuple[str, DataType]]
    ):
        self._package = package
        self._source = source
        self._functions = functions
        self._jar_of_context = weakref.WeakKeyDictionary()
        self._sessions = weakref.WeakSet()

    def register(self, spark: SparkSession) -> None:
        """Register the UDFs in this session if they are not already registered."""
        if spark in self._sessions:
            return
        sc = spark.sparkContext
        java_session = spark._jsparkSession
        if sc not in self._jar_of_context:
            self._jar_of_context[sc] = write_shared_archive(
                spark, "functions.jar", self._compile(spark)
            )
        spark.sql(f"ADD JAR {sql.text(self._jar_of_context[sc])}")
        loader = java_session.sharedState().jarClassLoader()
        parse_type = getattr(spark._jvm, "org.apache.spark.sql.types.DataType").fromJson
        for name, (class_name, return_type) in self._functions.items():
            java_session.udf().register(
                name,
                loader.loadClass(class_name).newInstance(),
                parse_type(return_type.json()),
            )
        self._sessions.add(spark)

    def _compile(self, spark: SparkSession) -> dict[str, bytes]:
        compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
        compiler.cook(
            resources.files(self._package)
            .joinpath(self._source)
            .read_text(encoding="utf-8")
        )
        return {
            name.replace(".", "/") + ".class": bytes(code)
            for name, code in compiler.getBytecodes().items()
        }
