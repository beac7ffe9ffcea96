"""Run one job from a scheduler or a shell. Spark itself is configured by ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from stillroom.operators import captioning, tagging
from stillroom.plans import curate, publish, stages
from stillroom.plans.triggers import on_device, with_overrides
from stillroom.settings import PixelSettings, RunSettings, ScoringRule
from stillroom.streaming.ingest import ingest_folder

# Subcommand -> (description, help text for the source argument, extra positional argument or None).
_COMMANDS = {
    "curate": (
        "take raw images all the way to a published run",
        "folder of raw images",
        "run_id",
    ),
    "ingest": (
        "curate only the images that are new since the last call",
        "folder of raw images",
        "checkpoint",
    ),
    "preprocess": (
        "clean and save raw images and write their manifest",
        "folder of raw images",
        "run_id",
    ),
    "caption": ("add captions to a manifest", "manifest", None),
    "tag": ("add tags to a manifest", "manifest", None),
    "publish": ("add a tagged manifest to the dataset as a run", "manifest", "run_id"),
}


def parse_settings(text: str, device: str | None = None) -> RunSettings:
    """Parse JSON into ``RunSettings``. Each backend is either a name or an object with a preset and its options."""
    config = json.loads(text)
    for field, presets in (
        ("captioner", captioning.PRESETS),
        ("tagger", tagging.PRESETS),
    ):
        if isinstance(options := config.get(field), dict):
            config[field] = on_device(presets[options.pop("preset")], device, **options)
    for field, settings_cls in (("pixels", PixelSettings), ("scoring", ScoringRule)):
        config[field] = settings_cls(**config.get(field, {}))
    return RunSettings(**config)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job. ``curate`` fails if no image was processed successfully."""
    parser = argparse.ArgumentParser(prog="stillroom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (description, source_help, extra_arg) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("output", help="where to write")
        if extra_arg:
            subparser.add_argument(extra_arg)
        subparser.add_argument(
            "--settings",
            type=Path,
            help="JSON file with the settings that differ from the defaults",
        )
        subparser.add_argument(
            "--captioner", help="the caption backend for this run only"
        )
        subparser.add_argument("--tagger", help="the tagging backend for this run only")
        subparser.add_argument(
            "--device", help="where pretrained models run, such as cpu or cuda"
        )
    subparsers.choices["publish"].add_argument(
        "--mode", choices=("replace", "append"), default="replace"
    )
    subparsers.choices["publish"].add_argument(
        "--files", type=int, help="how many files the run's rows are written to"
    )
    args = parser.parse_args(argv)

    settings = parse_settings(
        args.settings.read_text(encoding="utf-8") if args.settings else "{}",
        args.device,
    )
    settings = with_overrides(settings, args.captioner, args.tagger, args.device)
    spark = SparkSession.builder.appName(f"stillroom {args.job}").getOrCreate()
    match args.job:
        case "curate":
            run = curate.curate_images(
                spark, args.source, args.output, args.run_id, settings
            )
            run.summary.show(truncate=False, vertical=True)
            publish.require_success(spark, args.output, args.run_id)
        case "ingest":
            ingest_folder(spark, args.source, args.output, args.checkpoint, settings)
        case "preprocess":
            stages.preprocess_images(
                spark, args.source, args.output, args.run_id, settings
            )
        case "caption":
            stages.caption_manifest(spark, args.source, args.output, settings.captioner)
        case "tag":
            stages.tag_manifest(
                spark,
                args.source,
                args.output,
                settings.tagger,
                settings.labels,
                settings.scoring,
            )
        case "publish":
            options = {"mode": args.mode, "files": args.files}
            publish.version_dataset(
                spark,
                args.source,
                args.output,
                args.run_id,
                settings.to_json(),
                **options,
            )


if __name__ == "__main__":
    logging.basicConfig()
    logging.getLogger("stillroom").setLevel(logging.INFO)
    main()
