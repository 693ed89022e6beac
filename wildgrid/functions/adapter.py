"""Build and load the adapter JAR that exposes Spark's bundled JTS library as Spark functions.

The package includes a JAR prebuilt from the sources in ``java/``, so clusters need no Java compiler. After changing
those sources, rebuild it with ``python -m wildgrid build-adapter``.
"""

import hashlib
import subprocess
import tempfile
import weakref
import zipfile
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import __file__ as pyspark_file
from pyspark.sql import SparkSession

PREFIX = "wildgrid_"
SQL_PREFIX = "wildgrid_sql_"
JAVA_SOURCE_DIR = Path(__file__).with_name("java")
JAR_PATH = Path(__file__).with_name("wildgrid-jts.jar")

_registry_by_session: weakref.WeakKeyDictionary[SparkSession, JavaObject] = (
    weakref.WeakKeyDictionary()
)


def install(spark: SparkSession) -> JavaObject:
    """Ship the JAR to the executors and register its functions, once per session. Returns the JVM-side registry."""
    if spark not in _registry_by_session:
        spark.sql(f"ADD JAR '{JAR_PATH.as_uri()}'")
        jvm_session = spark._jsparkSession
        registry = (
            jvm_session.sharedState()
            .jarClassLoader()
            .loadClass("wildgrid.Functions")
            .newInstance()
        )
        registry.registerAll(jvm_session, PREFIX)
        _registry_by_session[spark] = registry
    return _registry_by_session[spark]


def install_for_sql(spark: SparkSession) -> JavaObject:
    """Register variants of the functions under ``SQL_PREFIX`` that tolerate unvalidated bytes and preserve SRIDs."""
    registry = install(spark).forSql()
    registry.registerAll(spark._jsparkSession, SQL_PREFIX)
    return registry


def is_jar_up_to_date() -> bool:
    """Return whether the packaged JAR was built from the current Java sources."""
    with zipfile.ZipFile(JAR_PATH) as jar:
        return jar.comment == _source_digest()


def build_jar() -> None:
    """Compile the Java sources against PySpark's bundled JARs. The build is byte-for-byte reproducible."""
    classpath = Path(pyspark_file).with_name("jars") / "*"
    with tempfile.TemporaryDirectory() as classes_dir:
        options = [
            "--release",
            "17",
            "-proc:none",
            "-cp",
            str(classpath),
            "-d",
            classes_dir,
        ]
        subprocess.run(
            ["javac", *options, *map(str, sorted(JAVA_SOURCE_DIR.glob("*.java")))],
            check=True,
        )
        with zipfile.ZipFile(JAR_PATH, "w") as jar:
            jar.comment = _source_digest()
            for class_file in sorted(Path(classes_dir).rglob("*.class")):
                entry = zipfile.ZipInfo(class_file.relative_to(classes_dir).as_posix())
                jar.writestr(entry, class_file.read_bytes(), zipfile.ZIP_DEFLATED)


def _source_digest() -> bytes:
    source_bytes = b"".join(
        source.read_bytes() for source in sorted(JAVA_SOURCE_DIR.glob("*.java"))
    )
    return hashlib.sha256(source_bytes).hexdigest().encode()
