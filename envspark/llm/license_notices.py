"""Standard notice templates for common licenses, keyed by SPDX identifier."""

from __future__ import annotations


def _build_gnu_notices(license_name: str, version: str) -> tuple[str, ...]:
    return (
        f"licensed under the {license_name}, version {version}",
        f"you can redistribute it and/or modify it under the terms of the {license_name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version",
    )


def _build_creative_commons_notices(code: str, terms: str) -> tuple[str, ...]:
    return (f"CC {code} 4.0", f"Creative Commons {terms} 4.0")


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _build_gnu_notices("GNU Affero General Public License", "3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "BSD-2-Clause": ("under the BSD 2-Clause License", _BSD_CONDITIONS),
    "BSD-3-Clause": (
        "under the BSD 3-Clause License",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "LGPL-3.0": _build_gnu_notices("GNU Lesser General Public License", "3"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
