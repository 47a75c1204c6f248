"""Reference texts used to train the licence classifier and confirm its predictions."""

# Common names and identifiers for each licence family.
LICENSE_NAMES = {
    "AGPL": (
        "GNU Affero General Public License",
        "Affero General Public License",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD 3-Clause License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "BSD-style license",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "MIT": ("MIT License", "License: MIT", "Expat License"),
    "MPL": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "public-domain": ("CC0 1.0", "CC0", "Unlicense", "Creative Commons Zero"),
}

# Common phrasings of a licence grant, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "This work is licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Content is available under {} unless otherwise noted",
    "Use of this source code is governed by a {}",
)

# Standard notices, as published with each licence.
NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}

# Sentences that share vocabulary with the notices but grant none of these licences.
HARD_NEGATIVES = (
    "She renewed her driver's license at the public office.",
    "The general public may use this library free of charge.",
    "He studied at MIT and released a new version of the software.",
    "Sie kommt mit dem Zug, und alle sind da.",
    "The Apache helicopter was released for use in version 2.0.",
    "All seats are reserved, and the rights of the public are not affected.",
    "A gnu is a large antelope.",
    "The House of Commons published a creative work on attribution.",
    "The bar is licensed under the terms of the local act.",
    "Mozilla published the source code of its program.",
    "Please cc me by Monday.",
)
