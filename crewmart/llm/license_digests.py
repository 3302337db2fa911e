"""Digests of long licences whose texts are not bundled with the library.

Each is the ``digest`` that ``scan_licenses`` computes for the published text. Where a licence has
two, the second covers the text up to "END OF TERMS AND CONDITIONS", since projects often omit the
appendix.
"""

LONG_LICENSE_DIGESTS = [
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "e323b5c330fc792a1c407eeb4ecc42c73d20c72a11b5f875e8cc746e7bf22a53"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6"),
    ("GPL-3.0", "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "d2c0620f3da5f8181335afc3fb633b9e18cb7d6c146a4a0864cd484228aebabf"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
]
