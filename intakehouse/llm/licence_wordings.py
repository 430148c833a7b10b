"""Public licence names and notice text, used to train the scanner and to verify its matches."""

UNKNOWN = "unknown"
PROPRIETARY = "Proprietary"

# Names and aliases for each licence family.
LICENCE_NAMES = {
    "AGPL": ("GNU Affero General Public License", "AGPL-3.0", "GNU AGPL"),
    "Apache": ("Apache License", "Apache License, Version 2.0", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GPL-3.0",
        "GPL-2.0",
        "GNU GPL",
    ),
    "LGPL": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "GNU LGPL"),
    "MIT": ("MIT License", "License-Identifier: MIT", "Expat License"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "Public-Domain": ("CC0 1.0", "CC0 1.0 Universal", "Public Domain Dedication"),
}

# Sentences from the licences and their standard notices that identify a family on their own.
PASSAGES = {
    "Apache": ("You may not use this file except in compliance with the License.",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "Public-Domain": (
        "This is free and unencumbered software released into the public domain.",
        "Dedicated to the public domain.",
        "Released into the public domain.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Licence notice templates. The placeholder is the licence name.
GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under the {}.",
    "Released under the {}.",
    "SPDX-License-Identifier: {}",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {} license.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "Copyright the authors. All rights reserved. This file is subject to the terms of the {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {} as published by the Free Software Foundation, either version 3 of the License, or"
    " (at your option) any later version.",
)

# Templates for the text that typically surrounds a passage.
CONTEXT_TEMPLATES = (
    "{}",
    "Copyright 2020 the authors. {}",
    "{} See the LICENSE file for details.",
)

# Licences outside the supported families, which should be classified as unknown.
OTHER_LICENCE_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Community Data License Agreement",
    "Eclipse Public License, Version 2.0",
    "Open Government Licence 3.0",
    "Open Font License, Version 1.1",
    "General Terms 4.0 International",
)

# Synthetic sentences that use licence vocabulary but do not grant a licence.
NEGATIVE_EXAMPLES = (
    "She studied at MIT and earned a license to practise.",
    "The Apache server logs every request to a file.",
    "The general public may use the free source of water.",
    "All seats are reserved, and human rights groups were granted permission to attend.",
    "The creative team met on the commons to discuss attribution.",
    "Version 2.0 of the software was released with new documentation.",
    "A gnu is a large antelope; the lesser kudu is a smaller one.",
    "The domain was dedicated to public transport timetables.",
    "Any person obtaining a driving licence must meet the following conditions.",
    "Mozilla published a copy of the code in binary and source forms.",
    "The engine displaces 400 cc and reaches speed in 4.0 seconds.",
    "Wir fahren mit dem Zug.",
)
