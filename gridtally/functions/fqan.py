"""Community (VO), group and role from an FQAN such as ``/vo/group/Role=x/Capability=NULL``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vo_parts(fqan: Column) -> tuple[Column, Column, Column]:
    """Return ``(VO, VOGroup, VORole)`` columns for an FQAN column.

    Only the text before the first ``;`` counts.  Text not starting with ``/``
    is the VO itself, with no group or role.  Otherwise the VO is the first
    non-empty segment, the role the first segment starting with ``role=`` in
    any case (kept whole), and the group the path before the role, or the whole
    path when there is no role.  A NULL FQAN gives three NULLs.
    """
    base = F.substring_index(fqan, ";", 1)
    segs = F.filter(F.split(base, "/"), lambda s: s != "")
    role_pos = F.array_position(
        F.transform(segs, lambda s: F.lower(s).startswith("role=")), F.lit(True)
    )
    slashed = base.startswith("/")
    vo = F.when(slashed, F.get(segs, 0)).otherwise(base)
    role = F.when(slashed & (role_pos > 0), F.get(segs, (role_pos - 1).cast("int")))
    group_segs = F.when(role_pos > 0, F.slice(segs, 1, (role_pos - 1).cast("int"))).otherwise(segs)
    group = F.when(slashed, F.concat(F.lit("/"), F.array_join(group_segs, "/")))
    return vo, group, role
