"""Every library module imports on its own."""

import importlib
import pkgutil

import pytest

import shoplens

MODULES = sorted(m.name for m in pkgutil.walk_packages(shoplens.__path__, "shoplens.") if not m.name.endswith("__main__"))


@pytest.mark.parametrize("name", MODULES)
def test_module_imports(name):
    importlib.import_module(name)
