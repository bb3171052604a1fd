"""Phrases and notices by which software and content licences are recognised.

Words are as the scan sees them: lower-case, with punctuation as spaces.
"""

# Phrases that name a licence, and the labels they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, the phrase that a notice must hold, and the notice as its licence words it.
NOTICES = [
    ("agpl-3.0", "gnu affero general public license", """this program is free software you can redistribute it and or modify it
        under the terms of the gnu affero general public license as published by the free software foundation"""),
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "apache license version 2 0", """licensed under the apache license version 2 0 the license you may not use this
        file except in compliance with the license you may obtain a copy of the license at"""),
    ("bsd", "redistribution and use in source and binary forms", """redistribution and use in source and binary forms with or
        without modification are permitted provided that the following conditions are met"""),
    ("cc-by-4.0", "creative commons attribution 4 0", """this work is licensed under a creative commons attribution 4 0
        international license"""),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("gpl", "gnu general public license", """this program is free software you can redistribute it and or modify it under the
        terms of the gnu general public license as published by the free software foundation"""),
    ("gpl-3.0", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute", """permission to use copy modify and or distribute this software
        for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies"""),
    ("lgpl", "gnu lesser general public license", """this library is free software you can redistribute it and or modify it
        under the terms of the gnu lesser general public license as published by the free software foundation"""),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", """permission is hereby granted free of charge to any person
        obtaining a copy of this software and associated documentation files the software to deal in the software without
        restriction"""),
    ("mpl-2.0", "mozilla public license", """this source code form is subject to the terms of the mozilla public license v 2 0
        if a copy of the mpl was not distributed with this file you can obtain one at"""),
    ("unlicense", "released into the public domain", """this is free and unencumbered software released into the public domain
        anyone is free to copy modify publish use compile sell or distribute this software"""),
]
