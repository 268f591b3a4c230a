"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A labeled license text, matched word for word if `exact` and fuzzy-matched otherwise."""

    label: str
    text: str
    exact: bool = False


# Names of the three most common licenses.
BASE_PHRASES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Standard short notices and well-known excerpts of public licenses.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "CC BY-NC"),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    Template("cc-by-nc-nd", "CC BY-NC-ND"),
    Template("cc-by-nc-sa", "CC BY-NC-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    Template("cc-by-sa", "CC BY-SA"),
    Template(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    Template("cc0", "CC0 1.0 Universal"),
    *(
        Template(
            label,
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {name} Public License as published by the Free Software Foundation",
        )
        for label, name in dict(
            gpl="General", lgpl="Lesser General", agpl="Affero General"
        ).items()
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
