"""The input tables in a data directory, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilemill import schemas
from profilemill.functions.model import Model
from profilemill.runtime import repartition_small_input, create_work_folder
from profilemill.sources.feeds import FileFeed
from profilemill.sources.locations import Location
from profilemill.sources.model_store import load_model
from profilemill.sources.picture_hosts import StoredPictureHost
from profilemill.sources.profile_table import ProfileTable
from profilemill.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "api_responses": schemas.API_RESPONSES,
    "profile_messages": schemas.MESSAGES,
    "message_repairs": schemas.MESSAGE_REPAIRS,
    "stored_profiles": schemas.PROFILES,
    "edit_requests": schemas.EDIT_REQUESTS,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
    "picture_files": schemas.PICTURE_FILES,
    "score_requests": schemas.SCORE_REQUESTS,
    "embeddings": schemas.FEATURE_VECTORS,
    "vector_lines": schemas.VECTOR_LINES,
    "word_queries": schemas.WORD_QUERIES,
}


class Tables:
    """A data directory where each table is stored as `<name>.parquet`, either a file or a directory of files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = Location(spark, data_dir)

    def read(self, name: str) -> DataFrame:
        return self.feed(name).read()

    def whole(self, name: str) -> DataFrame:
        """Read a table with all of its stored columns, for jobs that copy it."""
        return self.feed(name).location.read_table()

    def feed(self, name: str) -> FileFeed:
        return FileFeed(self.folder / f"{name}.parquet", TABLE_SCHEMAS[name])

    def topic(self) -> FolderTopic:
        return FolderTopic(self.folder / "profile_messages.parquet")

    def payloads(self) -> DataFrame:
        """Return `url, payload` for every image file, partitioned for decoding on all cores."""
        return repartition_small_input(
            self.read("picture_files").select("url", "payload")
        )

    def picture_host(self) -> StoredPictureHost:
        return StoredPictureHost(self.read("picture_files"))

    def model(self) -> Model:
        return load_model(self.folder / "model_layers.parquet")

    def working_table(self) -> ProfileTable:
        """Create a keyed table in a working directory, seeded with the stored profiles."""
        table = ProfileTable(create_work_folder(self.folder.spark))
        table.load(self.read("stored_profiles"))
        return table
