"""Licence phrases and the wording of common licence notices, as searched by ``licenses``.

A notice is known by its label, its wording, and the key phrases that must stand in
a text for the notice to count, whatever else was changed.
"""

PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

NOTICES = (
    ("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    (
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        ("apache license version 2 0",),
    ),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License", ("creative commons attribution",)),
    ("cc-by", "Licensed under CC BY", ("licensed under cc by",)),
    ("cc-by-nc", "Licensed under CC BY-NC", ("cc by nc",)),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA", ("cc by nc sa",)),
    ("cc-by-sa", "Licensed under CC BY-SA", ("cc by sa",)),
    ("cc0", "To the extent possible under law, the author has dedicated all copyright to the public domain CC0", ("cc0",)),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ("gnu general public license", "free software foundation"),
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee",),
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    ("mit", "Released under the MIT License", ("mit license",)),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license",),
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)
