"""Register the JDK's image codecs and the denoiser as Java UDFs.

Spark's ``image`` data source uses the same codecs, but it is read-only and limited to files that it lists itself.
The adapter in ``Codecs.java`` applies them to binary columns.
"""

from pyspark.sql import SparkSession

from stillroom.core.jvm import JavaFunctions
from stillroom.schemas import BINARY, BOOLEAN, DOUBLE, INT, LONG, columns

DECODE_UDF = "stillroom_decode"
ENCODE_UDF = "stillroom_encode"
MEASURE_UDF = "stillroom_measure"
DENOISE_UDF = "stillroom_denoise"

DECODED_SCHEMA = columns(
    width=INT, height=INT, pixels=BINARY, lossless=BOOLEAN, ms=DOUBLE, palette=BINARY
)
DENOISED_SCHEMA = columns(pixels=BINARY, ms=DOUBLE)
ENCODED_SCHEMA = columns(content=BINARY, ms=DOUBLE)

_CODECS = JavaFunctions(
    __package__,
    "Codecs.java",
    {
        DECODE_UDF: ("stillroom.Codecs$Decode", DECODED_SCHEMA),
        ENCODE_UDF: ("stillroom.Codecs$Encode", ENCODED_SCHEMA),
        MEASURE_UDF: ("stillroom.Codecs$Measure", LONG),
    },
)
_DENOISER = JavaFunctions(
    __package__, "Denoise.java", {DENOISE_UDF: ("stillroom.Denoise", DENOISED_SCHEMA)}
)


def register_denoiser(spark: SparkSession) -> None:
    """Register ``DENOISE_UDF`` in this session."""
    _DENOISER.register(spark)


def register_codecs(spark: SparkSession) -> None:
    """Register ``DECODE_UDF``, ``ENCODE_UDF`` and ``MEASURE_UDF`` in this session."""
    _CODECS.register(spark)
