"""Text templates for detecting common licences. Matching ignores case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracekiln.sources.tables import literal_table

# Phrases that identify a licence, mapped to its label. These require an exact match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
EXTRA_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "gnu affero general public license": "agpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "spdx license identifier apache 2": "apache-2",
    "spdx license identifier mit": "mit",
}

# The standard published notice for each licence label. These allow fuzzy matches.
NOTICES = {
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "gpl-family": (
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software"
    ),
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates for `scan_licenses`. Phrases use their text as their name."""
    phrases = BASE_PHRASES | EXTRA_PHRASES
    rows = [(phrase, label, phrase, True) for phrase, label in phrases.items()]
    rows += [
        (f"{label} notice", label, notice, False) for label, notice in NOTICES.items()
    ]
    return literal_table(spark, ["name", "label", "text", "exact"], rows)
