import gzip

import pytest

from fleetlife.errors import InputError
from fleetlife.sources.deliveries import TextFolderSource
from tests.support import write_files


@pytest.mark.parametrize(
    "names", [["loose/train.txt"], ["set_1/train_a.txt", "set_1/train_b.txt"]]
)
def test_rejects_file_with_ambiguous_dataset(spark, tmp_path, names):
    write_files(tmp_path, dict.fromkeys(names, "1 1\n"))
    with pytest.raises(InputError, match="only train file of a numbered folder"):
        TextFolderSource(str(tmp_path)).lines(spark)
