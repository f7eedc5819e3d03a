"""The library and its tests stand alone: no imports of the entry module or
of the timing and staging helpers kept outside the package."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
IMPORT = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)


def test_library_and_tests_do_not_import_outside_helpers():
    offenders = [
        str(path.relative_to(ROOT))
        for folder in ("tunelake", "tests")
        for path in (ROOT / folder).rglob("*.py")
        if IMPORT.search(path.read_text(encoding="utf-8"))
    ]
    assert offenders == []


def test_every_package_module_imports():
    import importlib

    for path in (ROOT / "tunelake").rglob("*.py"):
        module = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
