"""Licence notices to look for, as they are commonly written."""

LICENSE_TEXTS = {
    "MIT notice": "Released under the MIT License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of the
        License, or (at your option) any later version.""",
    "GPL-2.0-only": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License version 2 as published by the Free Software Foundation.""",
    "GPL-3.0-only": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, version 3.""",
    "LGPL-2.0-or-later": """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Library General Public License as published by the Free Software Foundation; either version 2 of the
        License, or (at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the
        License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
    "GPL-2.0 text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0 text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0 text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at""",
    "CC-BY-SA-3.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
        use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
}

_GPL = "GNU General Public License"
_LGPL = "GNU Lesser General Public License"
#: Phrases that must stand in a match, since they tell a licence or version from similar ones.
VERSION_WORDS = {
    "Apache-2.0 notice": ("Version 2.0",),
    "Apache-2.0": ("Version 2.0",),
    "GPL-3.0 notice": (_GPL, "version 3"),
    "GPL-3.0-or-later": (_GPL, "version 3", "any later version"),
    "GPL-3.0-only": (_GPL, "version 3"),
    "GPL-2.0-or-later": (_GPL, "version 2", "any later version"),
    "GPL-2.0-only": (_GPL, "version 2"),
    "LGPL-2.0-or-later": ("GNU Library General Public License", "version 2", "any later version"),
    "LGPL-2.1-or-later": (_LGPL, "version 2.1", "any later version"),
    "LGPL-3.0-or-later": (_LGPL, "version 3", "any later version"),
    "AGPL-3.0-or-later": ("GNU Affero General Public License", "version 3", "any later version"),
    "MPL-1.1": ("Mozilla Public License", "Version 1.1"),
    "MPL-2.0": ("Mozilla Public License", "v. 2.0"),
    "CC-BY-4.0 notice": ("Attribution 4.0",),
    "CC-BY-SA-3.0 notice": ("Attribution-ShareAlike 3.0",),
    "CC-BY-SA-4.0 notice": ("Attribution-ShareAlike 4.0",),
    "CC-BY-NC-4.0": ("Attribution-NonCommercial 4.0",),
}
