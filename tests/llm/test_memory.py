import mmap

from civicroster.llm import memory
from civicroster.llm.frames import materialize
from tests.compare import collect_sorted_rows

# Stay below malloc's mmap threshold: larger blocks are mapped individually and released on free.
BLOCK_BYTES = 100_000


def count_resident_blocks(spark, addresses: list[int]) -> int:
    """Count the JVM memory blocks at these addresses whose middle page is resident in RAM."""
    with open(
        f"/proc/{spark.sparkContext._gateway.proc.pid}/pagemap", "rb", buffering=0
    ) as pagemap:

        def is_resident(address: int) -> int:
            pagemap.seek((address + BLOCK_BYTES // 2) // mmap.PAGESIZE * 8)
            return memoryview(pagemap.read(8)).cast("Q")[0] >> 63

        return sum(map(is_resident, addresses))


def test_materialize_releases_freed_native_memory(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    blocks = [platform.allocateMemory(BLOCK_BYTES) for _ in range(600)]
    for block in blocks:
        platform.putLong(None, block + BLOCK_BYTES // 2, 1)
    freed, in_use = blocks[::2], blocks[1::2]
    for block in freed:
        platform.freeMemory(block)
    assert count_resident_blocks(spark, freed) > 0.9 * len(freed)

    materialize(spark.range(3), "numbers")
    assert count_resident_blocks(spark, freed) < 0.5 * len(freed)
    assert all(
        platform.getLong(None, block + BLOCK_BYTES // 2) == 1 for block in in_use
    )
    for block in in_use:
        platform.freeMemory(block)


def test_materialize_succeeds_when_jvm_cannot_release_memory(spark, monkeypatch):
    monkeypatch.setattr(memory, "_DIAGNOSTICS", "absent:type=DiagnosticCommand")
    assert collect_sorted_rows(materialize(spark.range(3), "numbers")) == [
        (0,),
        (1,),
        (2,),
    ]
