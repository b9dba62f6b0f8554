"""Default notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class NoticeTemplate:
    """A template for one variant of a licence notice.

    Attributes:
        label: Label assigned to matches. Several templates may share a label.
        text: Notice text of at least two words. Case and punctuation are ignored.
        key_phrases: Phrases that must all appear verbatim at the match location.
        least_share: Minimum IDF-weighted fraction of words that must match by position.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    least_share: float = 0.7


# Short licence mentions, which require an exact match.
MENTIONS = (
    NoticeTemplate("cc-by", "CC BY", least_share=1.0),
    NoticeTemplate("gpl", "General Public License", least_share=1.0),
    NoticeTemplate("reserved", "All rights reserved", least_share=1.0),
)

# Standard notices and opening text of common licences, with labels based on SPDX identifiers.
LICENCES = (
    NoticeTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    NoticeTemplate("mit", "under the MIT License", ("MIT License",)),
    NoticeTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("free of charge", "person obtaining a copy"),
    ),
    NoticeTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    NoticeTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    NoticeTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    NoticeTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    NoticeTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    NoticeTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    NoticeTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    *(
        NoticeTemplate(
            f"gpl-{version}.0",
            text,
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
        for text in (
            f"GNU General Public License, version {version}",
            "GNU General Public License as published by the Free Software Foundation, either "
            f"version {version} of the License",
        )
    ),
    *(
        NoticeTemplate(
            f"cc-{terms.lower()}-{version}", f"CC {terms} {version}", least_share=1.0
        )
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    ),
)
