"""End-to-end tests that run the jobs through the CLI."""

import pytest

from profilemill.cli import main
from profilemill.schemas import EDIT_REQUESTS, PICTURE_FILES
from profilemill.sources.model_store import load_report
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.topics import KafkaTopic
from profilemill.streaming import monitors
from tests.support.odd_tables import write_table
from tests.support.onnx_graph import build_patch_model
from tests.support.pictures import make_noise_image
from tests.support.rows import edit, collect_by_key, collect_sorted_tuples, uuid


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands `@name` to an input table path and `~name` to a path under `tmp_path`."""

    def expand_arg(arg):
        return {"@": f"{odd_dir}/{arg[1:]}.parquet", "~": f"{tmp_path}/{arg[1:]}"}.get(
            arg[0], arg
        )

    return lambda command: main(list(map(expand_arg, command.split())))


def test_pipeline_from_api_responses_to_profile_listing(run, folder):
    run("publish @api_responses ~topic ~producer")
    run("drop-resends ~topic ~clean ~resends --once")
    run(
        "ingest ~clean ~table ~ingest --once --model @model_layers --pictures @picture_files"
    )
    run("compact ~table")
    run("list-profiles ~table --output ~listing")
    profiles = collect_by_key((folder / "listing").read_table(), "id")
    assert len(profiles) == 4 and all(row["prediction"] for row in profiles.values())


def test_edits_are_idempotent_and_every_lookup_gets_a_response(run, folder, truth):
    run("load-profiles ~table @stored_profiles")
    run("edit ~table @edit_requests")
    edited_rows = collect_sorted_tuples(ProfileTable(folder / "table").read())
    run("edit-stream ~table @edit_requests ~checkpoint --once")
    assert collect_sorted_tuples(ProfileTable(folder / "table").read()) == edited_rows
    run("lookup ~table @lookup_requests --output ~answers")
    responses = collect_by_key((folder / "answers").read_table(), "request_id")
    assert responses.keys() == {
        row["request_id"] for row in truth.table("lookup_requests")
    }


def test_trains_finetunes_and_scores_with_new_model(run, folder, truth, capsys):
    run("load-profiles ~table @stored_profiles")
    run(
        "train ~table @model_layers ~model --pictures @picture_files --epochs 2 --batch-size 8 --seed 3 --sample 40"
    )
    settings = load_report(folder / "model")["settings"]
    assert (
        settings["epochs"],
        settings["batch_size"],
        settings["seed"],
        settings["augment"],
    ) == (2, 8, 3, True)
    assert settings["workers"] == 2
    run("finetune ~table ~model ~tuned --pictures @picture_files --steps 1")
    run(
        "score-urls @score_requests ~tuned --scaling mean --pictures @picture_files --output ~labels"
    )
    run(
        "score-stream @profile_messages ~tuned ~checkpoint --pictures @picture_files --output ~scores --once"
    )
    run("backfill ~table ~tuned --pictures @picture_files")
    assert (folder / "labels").read_table().count() == len(
        truth.table("score_requests")
    )
    assert (folder / "scores").read_table().count() == len(truth.messages)
    assert "scored" in capsys.readouterr().out


def test_all_stages_run_with_onnx_backbone(run, scorer, folder, truth):
    pytest.importorskip("onnxruntime")
    (folder / "backbone.onnx").write_bytes(
        build_patch_model(scorer.model.backbone, channels_last=True)
    )
    run("extract-features @picture_files ~backbone.onnx ~features")
    assert (folder / "features").read_table().filter(
        "size(features) = 64"
    ).count() == len(truth.rgb)
    run(
        "run-all @profile_messages ~backbone.onnx ~system --pictures @picture_files --epochs 1"
    )
    run(
        "learn-stream @profile_messages ~system/model ~online --pictures @picture_files --once"
    )
    assert (folder / "system/scores").read_table().count() == len(truth.messages)
    assert load_report(folder / "online/model")["model_version"] == 1


def test_monitor_metrics_count_every_message(run, folder, truth):
    run(
        "monitor @profile_messages ~figures --model @model_layers --pictures @picture_files --once"
    )
    for name, schema in (
        ("hourly", monitors.HOURLY_COUNTS_SCHEMA),
        ("daily", monitors.DAILY_AGREEMENT_SCHEMA),
    ):
        metrics_df = monitors.read_metrics(folder / "figures" / name, schema)
        assert sum(
            count for (count,) in collect_sorted_tuples(metrics_df, "messages")
        ) == len(truth.messages)


def test_loads_indexes_and_queries_word_vectors(run, tmp_path, capsys):
    (tmp_path / "vectors.txt").write_text("east 1 0\nnortheast 1 1\nwest -1 0\n")
    run("load-vectors ~vectors.txt ~vocabulary --dimension 2")
    run("index-vectors ~vocabulary ~index")
    for source in ("--dimension 2 ~vectors.txt", "--index ~index ~vocabulary"):
        run(f"similar-words {source} east nowhere --neighbors 1")
        stdout = capsys.readouterr().out
        assert "northeast" in stdout and "west" not in stdout
    run("lookup-words ~vocabulary west")
    assert "[-1.0, 0.0]" in capsys.readouterr().out


def test_republished_table_can_be_reingested(run, folder, truth):
    run("load-profiles ~table @stored_profiles")
    run("republish ~table ~topic")
    run("ingest ~topic ~copy ~checkpoint --once")
    expected = {key: row | {"prediction": None} for key, row in truth.profiles.items()}
    assert collect_by_key(ProfileTable(folder / "copy").read(), "id") == expected


def test_second_republish_supersedes_first(run, folder, tmp_path):
    write_table(
        tmp_path / "change", EDIT_REQUESTS, [edit(1, "update", uuid(1), email="new")]
    )
    for command in ("load-profiles ~table @stored_profiles", "edit ~table ~change"):
        run(command)
        run("republish ~table ~topic")
    run("ingest ~topic ~copy ~checkpoint --once --by-offset --batch-bytes 1")
    assert len(collect_by_key((folder / "topic").read_table(), "msg_offset")) == 120
    assert len((folder / "copy/changes").names()) > 1
    assert (
        collect_by_key(ProfileTable(folder / "copy").read(), "id")[uuid(1)]["email"]
        == "new"
    )


def test_edits_sync_to_external_store_and_can_be_listed(run, tables, folder, capsys):
    store_args = f"--store parquet --store-option path={folder}/store"
    (folder / "store").write_table(tables.read("stored_profiles"))
    run("load-profiles ~table @stored_profiles")
    run(f"edit ~table @edit_requests {store_args}")
    run(f"list-profiles store:// {store_args} --output ~outside")
    run("list-profiles ~table --output ~inside")
    profiles = collect_sorted_tuples((folder / "inside").read_table())
    assert collect_sorted_tuples((folder / "outside").read_table()) == profiles
    run("list-profiles ~table --show-rows 1000 --full-cells")
    stdout = capsys.readouterr().out
    assert len(profiles) > 20 and all(row[0] in stdout for row in profiles)


def test_kafka_options_are_passed_to_connector(run, monkeypatch):
    captured_options = {}
    monkeypatch.setattr(
        KafkaTopic,
        "append",
        lambda topic, df: captured_options.update(topic.writer_options()),
    )
    run(
        "republish ~table kafka://broker:9092/people --kafka-option kafka.max.block.ms=9 --kafka-option a=b=c"
    )
    assert captured_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "people",
        "kafka.max.block.ms": "9",
        "a": "b=c",
    }


def test_replay_erase_and_report_commands_produce_output(run, folder, capsys):
    run("ingest @profile_messages ~table ~checkpoint --once")
    run("replay ~table/rejected_messages @message_repairs ~table")
    run("erase @profile_messages @edit_requests @api_responses ~erased")
    run("audit @stored_profiles @profile_messages @edit_requests")
    run("failures @api_responses @profile_messages --pictures @picture_files")
    run("drift ~table @profile_messages @model_layers --pictures @picture_files")
    run(
        "cross-validate ~table @model_layers ~folds --pictures @picture_files --folds 2 --epochs 1"
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("match no dead letter", "old_value", "cause", "shift")
    )
    assert (folder / "erased").names() and (folder / "folds").names()


def test_runs_query_by_name_and_rejects_unknown_name(run, odd_dir, capsys):
    run(f"query profile_completeness {odd_dir}")
    assert "registrationdate" in capsys.readouterr().out
    with pytest.raises(LookupError, match="list_profiles"):
        run(f"query nonsense {odd_dir}")
