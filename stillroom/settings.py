"""Settings for a curation run. The defaults are the production configuration."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, fields, is_dataclass
from functools import partial

OUTPUT_EXTENSIONS = {"JPEG": "jpg", "PNG": "png", "WEBP": "webp"}

# The default zero-shot vocabulary.
DEFAULT_LABELS = (
    "outdoor scene",
    "indoor scene",
    "portrait",
    "landscape",
    "urban",
    "nature",
    "animals",
    "food",
    "technology",
    "architecture",
    "abstract",
    "night scene",
    "black and white",
    "close-up",
    "aerial view",
)


def check_output_format(output_format: str, quality: int) -> None:
    """Raise ``ValueError`` if the format is unsupported or the JPEG quality is out of range."""
    if output_format not in OUTPUT_EXTENSIONS:
        raise ValueError(
            f"Output format must be one of {sorted(OUTPUT_EXTENSIONS)}, not {output_format!r}"
        )
    if not 1 <= quality <= 100:
        raise ValueError(f"Quality must be from 1 to 100, not {quality}")


@dataclass(frozen=True)
class PixelSettings:
    """Settings for the preprocessing steps, in execution order. ``None`` disables a step.

    ``plain_names`` names each output file by its stem alone, so sources with the same stem overwrite each other.
    ``score_sharpness`` adds each source's ``quality_score`` to the manifest, tags blurry images, and records the
    average score in the run's lineage. ``upright`` applies the Exif orientation first, so the manifest's
    original dimensions are those of the oriented image.
    """

    denoise_strength: float | None = 10.0
    sharpen_kernel: int | None = 3
    equalize_clip: float | None = 2.0
    equalize_grid: tuple[int, int] = (8, 8)
    target_size: tuple[int, int] | None = (512, 512)
    colorspace: str = "RGB"
    output_format: str = "JPEG"
    quality: int = 90
    plain_names: bool = False
    score_sharpness: bool = False
    denoise_with_opencv: bool = False
    upright: bool = False

    def __post_init__(self):
        check_output_format(self.output_format, self.quality)
        # JSON arrays deserialize to lists, which aren't hashable, so convert them to tuples.
        for name in ("equalize_grid", "target_size"):
            object.__setattr__(
                self, name, getattr(self, name) and tuple(getattr(self, name))
            )


@dataclass(frozen=True)
class ScoringRule:
    """Tag selection settings: softmax over ``scale`` times cosine similarity, then the top k above a threshold."""

    top_k: int = 5
    threshold: float = 0.15
    scale: float = 100.0


@dataclass(frozen=True)
class BatchModel:
    """A model that runs on the executors in mini-batches.

    ``load`` is called once per Python worker and returns a function that takes a list of inputs and returns one
    result per input. Images are passed as RGB arrays, or as file paths when ``reads_paths`` is set. Set
    ``labels=()`` on a tagger to pass the run's vocabulary to its function as the ``labels`` keyword argument.
    With ``reads_palettes``, a palette image may be passed as a ``color.PalettePicture`` instead of an array.
    """

    backend: str
    name: str
    load: Callable[[], Callable[[list], Sequence]]
    batch_size: int = 4
    reads_paths: bool = False
    labels: tuple[str, ...] | None = None
    reads_palettes: bool = field(default=False, compare=False)

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError(f"Batch size must be positive, not {self.batch_size}")


@dataclass(frozen=True)
class DualEncoder:
    """An image encoder and a text encoder that share an embedding space."""

    image: BatchModel
    text: BatchModel


@dataclass(frozen=True)
class RunSettings:
    """All settings that determine a run's published output."""

    pipeline_version: str = "1.0.0"
    pixels: PixelSettings = PixelSettings()
    captioner: str | BatchModel = "blip"
    tagger: str | BatchModel | DualEncoder = "clip"
    labels: tuple[str, ...] = DEFAULT_LABELS
    scoring: ScoringRule = ScoringRule()

    def to_json(self) -> str:
        """Serialize the settings to JSON, including model names and options but not model code or input layout."""

        def serialize(obj: object) -> dict | list | None:
            if is_dataclass(obj):
                return {
                    option.name: getattr(obj, option.name)
                    for option in fields(obj)
                    if option.compare
                }
            return [obj.args, obj.keywords] if isinstance(obj, partial) else None

        return json.dumps(self, default=serialize)
