"""Notices by which texts and source files state their licence."""

TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0"""],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", """
        This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of
        the License, or (at your option) any later version."""],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", """
        This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of
        the License, or (at your option) any later version."""],
    "BSD": ["""
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer."""],
    "ISC": ["""
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""],
    "MPL-2.0": ["""
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/."""],
    "LGPL-2.0": ["""
        This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Library General Public License as published by the Free Software Foundation; either
        version 2 of the License, or (at your option) any later version."""],
    "LGPL-2.1": ["""
        This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version."""],
    "LGPL-3.0": ["""
        This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version."""],
    "AGPL-3.0": ["""
        This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU Affero General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version."""],
    "CC0-1.0": ["""
        To the extent possible under law, the person who associated CC0 with this work has waived all
        copyright and related or neighboring rights to this work.""", """
        To the extent possible under law, the author(s) have dedicated all copyright and related and
        neighboring rights to this software to the public domain worldwide."""],
    "Unlicense": ["""
        This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or
        as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""],
    "EPL-1.0": ["""
        This program and the accompanying materials are made available under the terms of the Eclipse
        Public License v1.0 which accompanies this distribution, and is available at
        http://www.eclipse.org/legal/epl-v10.html"""],
    "EPL-2.0": ["""
        This program and the accompanying materials are made available under the terms of the Eclipse
        Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""],
    "BSL-1.0": ["""
        Permission is hereby granted, free of charge, to any person or organization obtaining a copy of
        the software and accompanying documentation covered by this license (the "Software") to use,
        reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative
        works of the Software, and to permit third-parties to whom the Software is furnished to do so"""],
    "Zlib": ["""
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions:"""],
}

# Usual names of the licences in short notices, after one of the openings.
OPENINGS = ["Licensed under the", "Released under the", "Distributed under the", "Under the terms of the"]
GNU = {"GPL": ("GNU General Public License", "1 2 3"), "LGPL": ("GNU Lesser General Public License", "2.1 3"),
       "AGPL": ("GNU Affero General Public License", "1 3")}
SHORT_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License"],
    "Zlib": ["zlib License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0"],
    "Unlicense": ["Unlicense License"],
}
for _gnu, (_name, _versions) in GNU.items():
    for _v in _versions.split():
        SHORT_NAMES[f"{_gnu}-{_v if '.' in _v else _v + '.0'}"] = [
            f"{full}{version}{_v}" for full in (_name, f"GNU {_gnu}", _gnu) for version in (", version ", " v")
        ] + [f"{_gnu}v{_v} License", f"GNU {_gnu}v{_v}"]
for _license, _names in SHORT_NAMES.items():
    TEMPLATES.setdefault(_license, []).extend(f"{opening} {name}" for opening in OPENINGS for name in _names)

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _code, _name in CREATIVE_COMMONS.items():
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        TEMPLATES[f"CC-{_code}-{_v}"] = [
            f"Licensed under {article}{name} {_v}" for article in ("", "a ", "the ")
            for name in (f"CC {_code}", f"Creative Commons {_name}", f"Creative Commons {_name.replace('Derivatives', 'Derivs')}")]
TEMPLATES = {name: list(dict.fromkeys(notices)) for name, notices in TEMPLATES.items()}
