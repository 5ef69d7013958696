"""Default text templates for licence detection."""

# Sections of the published BSD and MIT texts shared by multiple templates.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: 1. Redistributions
    of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_THIRD_CONDITION = """Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
    any express or implied warranties, including, but not limited to, the implied warranties of
    merchantability and fitness for a particular purpose are disclaimed. In no event shall the
    copyright holder or contributors be liable for any direct, indirect, incidental, special,
    exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and
    on any theory of liability, whether in contract, strict liability, or tort (including negligence
    or otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""

# Standard notices and the texts of short licences, keyed by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU Affero General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License.""",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_THIRD_CONDITION,
        f"{_BSD_CONDITIONS} 3. {_BSD_THIRD_CONDITION} {_BSD_DISCLAIMER}",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0
        International License.""",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        """This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0
        International License.""",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International
        License.""",
    ],
    "CC0-1.0": [
        "This work is marked with CC0 1.0 Universal.",
        """To the extent possible under law, the author has waived all copyright and related or
        neighboring rights to this work.""",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version.""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "LGPL-2.1": [
        """This library is free software; you can redistribute it and/or modify it under the terms
        of the GNU Lesser General Public License as published by the Free Software Foundation;
        either version 2.1 of the License, or (at your option) any later version.""",
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        _MIT_GRANT,
        f"""{_MIT_GRANT} The above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the Software. The Software is provided "as is",
        without warranty of any kind, express or implied, including but not limited to the
        warranties of merchantability, fitness for a particular purpose and noninfringement. In no
        event shall the authors or copyright holders be liable for any claim, damages or other
        liability, whether in an action of contract, tort or otherwise, arising from, out of or in
        connection with the Software or the use or other dealings in the Software.""",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
