"""ZIP archives as binary column values."""

import io
import zipfile
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def build_zip_archive(
    text: Column, filename: str, static_files: Mapping[str, str]
) -> Column:
    """Build a deterministic ZIP archive of ``static_files`` and ``text`` stored as ``filename``."""

    def build_archive(content: str) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, body in {**static_files, filename: content}.items():
                archive.writestr(zipfile.ZipInfo(path), body, zipfile.ZIP_DEFLATED)
        return buffer.getvalue()

    @arrow_udf("binary")
    def pack_archives(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_archive(content) for content in texts.to_pylist()], pa.binary()
        )

    return pack_archives(text)
