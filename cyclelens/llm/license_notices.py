"""Distinctive sentences of licence texts, notices and links.

Each rule has its label, its priority (0 is the strongest), a keyword that every
match holds, and a regular expression over text in lower case with every run of
punctuation and white space as one space.

Priority 0 is a notice or clause that only this licence has, 1 a title or a
link, 2 a sentence that several versions share, and 3 a part of a notice that
names no licence by itself.
"""

NOTICES = (
    # MIT and its relatives
    ("mit", 0, "to deal in the software without restriction", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files (?:\S+ ){1,3}to deal in the software without restriction"),
    ("mit", 2, "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 2, "permission notice shall be included in all copies", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-0", 0, "sell copies of the software and to permit persons", r"sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("x11", 0, "except as contained in this notice the name", r"except as contained in this notice the names? of (?:\S+ ){1,12}shall not be used in advertising or otherwise to promote the sale"),
    ("json", 0, "shall be used for good not evil", r"the software shall be used for good not evil"),
    ("mit", 1, "opensource org licenses mit", r"opensource org licenses mit(?: license)?"),
    ("isc", 0, "permission to use copy modify and or distribute", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("isc", 0, "permission to use copy modify and distribute this software for any", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is and"),
    ("0bsd", 0, "with or without fee is hereby granted the software", r"for any purpose with or without fee is hereby granted the software is provided"),
    ("isc", 1, "opensource org licenses isc", r"opensource org licenses isc(?: license)?"),
    ("hpnd", 0, "copy modify and distribute this software and its documentation for any purpose", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ntp", 0, "makes no representations about the suitability", r"makes no representations about the suitability (?:of )?this software for any purpose"),
    ("ncsa", 0, "to deal with the software without restriction", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files (?:\S+ ){1,3}to deal with the software without restriction"),
    ("ncsa", 1, "illinois ncsa open source license", r"university of illinois ncsa open source license"),
    ("curl", 0, "copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied", r"copyright notice and this permission notice appear in all copies the software is provided as is without warranty of any kind express or implied"),
    ("postgresql", 0, "and without a written agreement is hereby granted", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("tcl", 0, "existing copyright notices are retained in all copies", r"provided that existing copyright notices are retained in all copies and that this notice is included verbatim in any distributions"),
    # BSD
    ("bsd", 2, "redistribution and use in source and binary forms", r"redistribution and use in source and binary forms"),
    ("bsd", 2, "redistributions of source code must retain", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-2-clause", 0, "provided with the distribution this software is provided", r"materials provided with the distribution this software is provided"),
    ("bsd-3-clause", 0, "may be used to endorse or promote products derived from this software", r"neither the names? of (?:\S+ ){1,30}may be used to endorse or promote products derived from this software"),
    ("bsd-3-clause", 0, "the name of the author may not be used to endorse", r"the name of the author may not be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", 0, "all advertising materials mentioning features", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause-clear", 0, "no express or implied licenses to any party s patent rights", r"no express or implied licenses to any party s patent rights are granted by this license"),
    ("bsd-2-clause", 1, "opensource org licenses bsd 2 clause", r"opensource org licenses bsd 2 clause"),
    ("bsd-3-clause", 1, "opensource org licenses bsd 3 clause", r"opensource org licenses bsd 3 clause"),
    ("bsd", 2, "governed by a bsd style license", r"use of this source code is governed by a bsd style license"),
    # GNU
    ("gpl-1.0", 0, "either version 1 or at your option any later version", r"gnu general public license as published by the free software foundation either version 1 or at your option any later version"),
    ("gpl-2.0", 0, "gnu general public license as published by the free software foundation either version 2", r"gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-3.0", 0, "gnu general public license as published by the free software foundation either version 3", r"gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2.0", 0, "general public license version 2 as published by", r"gnu general public license version 2 as published by the free software foundation"),
    ("gpl-3.0", 0, "general public license version 3 as published by", r"gnu general public license version 3 as published by the free software foundation"),
    ("gpl-2.0", 0, "foundation version 2 of the license", r"gnu general public license as published by the free software foundation version 2 of the license"),
    ("gpl-3.0", 0, "foundation version 3 of the license", r"gnu general public license as published by the free software foundation version 3 of the license"),
    ("gpl-2.0", 3, "either version 2 of the license or", r"either version 2 of the license or (?:at your option )?any later version"),
    ("gpl-3.0", 3, "either version 3 of the license or", r"either version 3 of the license or (?:at your option )?any later version"),
    ("gpl-1.0", 1, "general public license version 1 february 1989", r"gnu general public license version 1 february 1989"),
    ("gpl-2.0", 1, "general public license version 2 june 1991", r"gnu general public license version 2 june 1991"),
    ("gpl-3.0", 1, "general public license version 3 29 june 2007", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2.0", 0, "the licenses for most software are designed to take away your freedom", r"the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl-3.0", 0, "is a free copyleft license for software and other kinds of works", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl", 2, "received a copy of the gnu general public license", r"you should have received a copy of the gnu general public license"),
    ("gpl-2.0", 1, "gnu org licenses old licenses gpl 2 0", r"gnu org licenses old licenses gpl 2 0"),
    ("gpl-3.0", 1, "gnu org licenses gpl 3 0", r"gnu org licenses gpl 3 0"),
    ("gpl", 2, "gnu org licenses gpl", r"gnu org licenses gpl"),
    ("gpl", 2, "gnu org copyleft gpl", r"gnu org copyleft gpl"),
    ("lgpl-2.0", 0, "library general public license as published by", r"gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("lgpl-2.1", 0, "lesser general public license as published by the free software foundation either version 2 1", r"gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3.0", 0, "lesser general public license as published by the free software foundation either version 3", r"gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("lgpl-2.1", 3, "either version 2 1 of the license", r"either version 2 1 of the license"),
    ("lgpl-2.0", 1, "library general public license version 2 june 1991", r"gnu library general public license version 2 june 1991"),
    ("lgpl-2.1", 1, "lesser general public license version 2 1 february 1999", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3.0", 1, "lesser general public license version 3 29 june 2007", r"gnu lesser general public license version 3 29 june 2007"),
    ("lgpl-3.0", 0, "incorporates the terms and conditions of version 3 of the gnu general", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lgpl", 2, "received a copy of the gnu lesser general public license", r"you should have received a copy of the gnu lesser general public license"),
    ("lgpl-2.1", 1, "gnu org licenses old licenses lgpl 2 1", r"gnu org licenses old licenses lgpl 2 1"),
    ("lgpl-3.0", 1, "gnu org licenses lgpl 3 0", r"gnu org licenses lgpl 3 0"),
    ("agpl-3.0", 0, "affero general public license as published by", r"gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3.0", 1, "affero general public license version 3 19 november 2007", r"gnu affero general public license version 3 19 november 2007"),
    ("agpl-3.0", 0, "ensure cooperation with the community in the case of network server software", r"specifically designed to ensure cooperation with the community in the case of network server software"),
    ("agpl-3.0", 1, "gnu org licenses agpl", r"gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", 0, "under the terms of the gnu free documentation license", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", 2, "with no invariant sections", r"with no invariant sections no front cover texts and no back cover texts"),
    ("gfdl", 1, "gnu org licenses fdl", r"gnu org licenses fdl(?: 1 \d)?"),
    ("gnu-all-permissive", 0, "copying and distribution of this file with or without modification", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    # Apache, Mozilla, Eclipse and other foundations
    ("apache-2.0", 0, "licensed under the apache license version 2 0 the license", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2.0", 1, "apache license version 2 0 january 2004", r"apache license version 2 0 january 2004"),
    ("apache-2.0", 1, "apache org licenses license 2 0", r"apache org licenses license 2 0"),
    ("apache-2.0", 0, "patent license to make have made use offer to sell sell import and otherwise transfer the work", r"patent license to make have made use offer to sell sell import and otherwise transfer the work"),
    ("apache-1.1", 0, "the names apache and apache software foundation", r"the names apache and apache software foundation must not be used to endorse or promote products derived from this software"),
    ("apache-1.0", 0, "developed by the apache group for use in the apache http server project", r"this product includes software developed by the apache group for use in the apache http server project"),
    ("mpl-2.0", 0, "source code form is subject to the terms of the mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", 0, "subject to the mozilla public license version 1 1", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-1.0", 0, "subject to the mozilla public license version 1 0", r"the contents of this file are subject to the mozilla public license version 1 0"),
    ("mpl-2.0", 1, "mozilla org mpl 2 0", r"mozilla org mpl 2 0"),
    ("mpl-1.1", 1, "mozilla org mpl mpl 1 1", r"mozilla org mpl mpl 1 1"),
    ("npl-1.1", 0, "subject to the netscape public license", r"subject to the netscape public license version 1 1"),
    ("epl-1.0", 0, "under the terms of the eclipse public license v1 0", r"made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", 0, "under the terms of the eclipse public license 2 0", r"made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", 1, "eclipse org legal epl v10", r"eclipse org legal epl v10"),
    ("epl-2.0", 1, "eclipse org legal epl 2 0", r"eclipse org legal epl 2 0"),
    ("epl-2.0", 1, "eclipse org legal epl v20", r"eclipse org legal epl v20"),
    ("epl", 2, "terms of this eclipse public license", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl-1.0", 0, "terms of this common public license", r"the accompanying program is provided under the terms of this common public license"),
    ("ipl-1.0", 0, "terms of this ibm public license", r"the accompanying program is provided under the terms of this ibm public license"),
    ("cddl-1.0", 0, "subject to the terms of the common development and distribution license", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("cddl-1.0", 1, "opensource org licenses cddl", r"opensource org licenses cddl(?: 1 0)?"),
    ("eupl-1.2", 0, "licensed under the eupl version 1 2", r"licensed under the eupl version 1 2"),
    ("eupl-1.1", 0, "licensed under the eupl version 1 1", r"licensed under the eupl version 1 1"),
    ("cecill-2.1", 1, "cecill free software license agreement", r"cecill free software license agreement"),
    ("cecill", 2, "governed by the cecill", r"this software is governed by the cecill(?: [bc])? license"),
    ("osl-3.0", 0, "licensed under the open software license version 3 0", r"licensed under the open software license version 3 0"),
    ("afl-3.0", 0, "licensed under the academic free license version 3 0", r"licensed under the academic free license version 3 0"),
    ("apsl-2.0", 0, "apple public source license version 2 0", r"subject to the apple public source license version 2 0"),
    ("ms-pl", 1, "microsoft public license ms pl", r"microsoft public license ms pl"),
    ("ms-rl", 1, "microsoft reciprocal license ms rl", r"microsoft reciprocal license ms rl"),
    ("qpl-1.0", 1, "the q public license version 1 0", r"the q public license version 1 0"),
    ("artistic-1.0", 0, "semblance of artistic control over the development of the package", r"the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2.0", 1, "artistic license 2 0", r"artistic license 2 0"),
    ("artistic-2.0", 0, "maintains some artistic control over the development of that package", r"the copyright holder maintains some artistic control over the development of that package"),
    ("perl", 0, "under the same terms as perl itself", r"(?:redistribute it and or modify it )?under the same terms as perl itself"),
    ("ruby", 0, "under the same terms as ruby", r"(?:redistribute it and or modify it )?under the same terms as ruby"),
    # Single projects
    ("zlib", 0, "the origin of this software must not be misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", 2, "altered source versions must be plainly marked", r"altered source versions must be plainly marked as such"),
    ("bsl-1.0", 0, "obtaining a copy of the software and accompanying documentation covered by this license", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsl-1.0", 1, "boost org license 1 0", r"boost org license 1 0"),
    ("unlicense", 0, "this is free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", 1, "unlicense org", r"unlicense org"),
    ("wtfpl", 0, "you just do what the fuck you want to", r"you just do what the fuck you want to"),
    ("wtfpl", 1, "do what the fuck you want to public license", r"do what the fuck you want to public license"),
    ("beerware", 0, "you can buy me a beer in return", r"you can buy me a beer in return"),
    ("python-2.0", 0, "between the python software foundation", r"this license agreement is between the python software foundation"),
    ("php-3.01", 0, "subject to version 3 01 of the php license", r"this source file is subject to version 3 01 of the php license"),
    ("php-3.0", 0, "subject to version 3 0 of the php license", r"this source file is subject to version 3 0 of the php license"),
    ("openssl", 0, "developed by the openssl project for use in the openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ssleay", 0, "cryptographic software written by eric young", r"this product includes cryptographic software written by eric young"),
    ("ijg", 0, "based in part on the work of the independent jpeg group", r"this software is based in part on the work of the independent jpeg group"),
    ("ftl", 0, "portions of this software are copyright", r"portions of this software are copyright (?:\S+ ){1,4}the freetype project"),
    ("sleepycat", 0, "redistributions in any form must be accompanied by information on how to obtain complete source code", r"redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("vim", 0, "no restrictions on distributing unmodified copies of vim", r"there are no restrictions on distributing unmodified copies of vim"),
    ("info-zip", 0, "info zip is defined as the following set of individuals", r"info zip is defined as the following set of individuals"),
    ("lppl-1.3c", 0, "conditions of the latex project public license", r"under the conditions of the latex project public license"),
    ("w3c", 1, "w3c software notice and license", r"w3c software notice and license"),
    ("unicode", 0, "obtaining a copy of the unicode data files", r"permission is hereby granted free of charge to any person obtaining a copy of the unicode data files and any associated documentation"),
    ("zpl-2.1", 1, "zope public license zpl version 2 1", r"zope public license zpl version 2 1"),
    ("upl-1.0", 1, "the universal permissive license", r"the universal permissive license(?: upl)? version 1 0"),
    ("blueoak-1.0.0", 1, "blue oak model license", r"blue oak model license"),
    ("mulanpsl-2.0", 0, "is licensed under mulan psl v2", r"is licensed under mulan psl v2"),
    ("fair", 0, "usage of the works is permitted provided that this instrument is retained", r"usage of the works is permitted provided that this instrument is retained with the works"),
    ("sqlite-blessing", 0, "may you do good and not evil", r"may you do good and not evil"),
    # Licences with limits on use
    ("busl-1.1", 0, "make non production use of the licensed work", r"create derivative works redistribute and make non production use of the licensed work"),
    ("busl-1.1", 1, "mariadb com bsl11", r"mariadb com bsl11"),
    ("sspl-1.0", 0, "make the functionality of the program or a modified version available to third parties as a service", r"if you make the functionality of the program or a modified version available to third parties as a service"),
    ("elastic-2.0", 0, "may not provide the software to third parties as a hosted or managed service", r"you may not provide the software to third parties as a hosted or managed service"),
    ("commons-clause", 0, "does not grant to you the right to sell the software", r"the license does not grant to you the right to sell the software"),
    ("polyform-noncommercial-1.0.0", 1, "polyform noncommercial license", r"polyform noncommercial license"),
    ("polyform-shield-1.0.0", 1, "polyform shield license", r"polyform shield license"),
    ("openrail", 1, "responsible ai license", r"(?:open )?responsible ai license"),
    # Works, fonts and data
    ("ofl-1.1", 0, "font software is licensed under the sil open font license", r"this font software is licensed under the sil open font license version 1 1"),
    ("ofl-1.1", 1, "scripts sil org ofl", r"scripts sil org ofl"),
    ("odbl", 0, "made available under the open database license", r"made available under the open database license"),
    ("odbl", 1, "opendatacommons org licenses odbl", r"opendatacommons org licenses odbl(?: 1 0)?"),
    ("odc-by", 1, "opendatacommons org licenses by", r"opendatacommons org licenses by(?: 1 0)?"),
    ("pddl", 1, "opendatacommons org licenses pddl", r"opendatacommons org licenses pddl(?: 1 0)?"),
    ("odc-by", 0, "made available under the open data commons attribution license", r"made available under the open data commons attribution license"),
    ("ogl-uk-3.0", 0, "contains public sector information licensed under the open government licence", r"contains public sector information licensed under the open government licence v3 0"),
    ("cc0-1.0", 0, "waived all copyright and related or neighboring rights", r"waived all copyright and related or neighboring rights"),
    ("cc0-1.0", 1, "creativecommons org publicdomain zero", r"creativecommons org publicdomain zero 1 0"),
    ("public-domain", 1, "creativecommons org publicdomain mark", r"creativecommons org publicdomain mark 1 0"),
    ("cc-by-nc-nd", 1, "creativecommons org licenses by nc nd", r"creativecommons org licenses by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", 1, "creativecommons org licenses by nc sa", r"creativecommons org licenses by nc sa(?: \d \d)?"),
    ("cc-by-nc", 1, "creativecommons org licenses by nc", r"creativecommons org licenses by nc(?: \d \d)?"),
    ("cc-by-nd", 1, "creativecommons org licenses by nd", r"creativecommons org licenses by nd(?: \d \d)?"),
    ("cc-by-sa", 1, "creativecommons org licenses by sa", r"creativecommons org licenses by sa(?: \d \d)?"),
    ("cc-by", 1, "creativecommons org licenses by", r"creativecommons org licenses by(?: \d \d)?"),
    ("cc-by-nc-nd", 1, "attribution noncommercial noderivatives", r"attribution noncommercial noderivatives \d 0 international"),
    ("cc-by-nc-sa", 1, "attribution noncommercial sharealike", r"attribution noncommercial sharealike \d 0 international"),
    ("cc-by-nc", 1, "attribution noncommercial", r"attribution noncommercial \d 0 international"),
    ("cc-by-nd", 1, "attribution noderivatives", r"attribution noderivatives \d 0 international"),
    ("cc-by-sa", 1, "attribution sharealike", r"attribution sharealike \d 0 international"),
    ("cc-by", 1, "attribution 4 0 international", r"(?:creative commons )?attribution 4 0 international"),
    ("public-domain", 0, "dedicate any and all copyright interest", r"dedicate any and all copyright interest in the software to the public domain"),
    ("public-domain", 0, "placed in the public domain", r"(?:has been |is |was )?(?:hereby )?placed in the public domain"),
)
