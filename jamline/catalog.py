"""Job registry. A job is any public function in the job packages whose first parameters are ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from jamline.settings import SettingError

Job = Callable[..., DataFrame]

_PACKAGES = ("jamline.plans", "jamline.reports", "jamline.models", "jamline.streaming")
_SHARED_OPTIONS = ("jam_factor", "features", "start", "end")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    modules = [
        import_module(module_info.name)
        for package in _PACKAGES
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def prepare_job(name: str, /, **options: str) -> Job:
    """Validate raw string options before any data is read, and return the job as a callable of ``(spark, data_dir)``.

    Every job accepts ``jam_factor``, ``features``, ``start`` and ``end`` and ignores those that do not apply, so
    related jobs can share one configuration. Omitted options use the job's defaults. Any other option must be a
    parameter of the job.
    """
    job = discover_jobs().get(name)
    if job is None:
        raise SettingError("bad_job", f"there is no job {name!r}; see 'jamline list'")
    parameters = inspect.signature(job).parameters
    job_options = [option for option in list(parameters)[2:] if option != "settings"]
    if unknown_options := [
        option for option in options if option not in (*job_options, *_SHARED_OPTIONS)
    ]:
        raise SettingError(
            "bad_option",
            f"{name} takes the options {[*_SHARED_OPTIONS, *job_options]}, not {unknown_options}",
        )
    job_kwargs = {
        option: value for option, value in options.items() if option in job_options
    }
    if "settings" in parameters:
        job_kwargs["settings"] = parameters["settings"].default.changed(
            *map(options.get, _SHARED_OPTIONS)
        )
    return partial(job, **job_kwargs)


def _is_job(function: Callable) -> bool:
    first_parameters = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and first_parameters == [
        "spark",
        "data_dir",
    ]
