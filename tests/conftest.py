from tests.support.fixtures import (
    awkward_dir,
    pointless_dir,
    sample_dir,
    spark,
    written_plans,
)

__all__ = ["awkward_dir", "pointless_dir", "sample_dir", "spark", "written_plans"]
