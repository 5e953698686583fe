-- The standard flavors of the cloud.
SELECT * FROM (
    VALUES
        ('m1.tiny', 1, 512, 1), ('m1.small', 1, 2048, 20), ('m1.medium', 2, 4096, 40),
        ('storage.medium', 1, 4096, 2048), ('m1.large', 4, 8192, 80), ('m1.xlarge', 8, 16384, 160),
        ('m1.xxlarge', 8, 32768, 160), ('m1.xxxlarge', 16, 32768, 160)
) AS flavors (flavor, vcpus, memory_mb, root_gb)
