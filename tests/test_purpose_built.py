"""CSV reading, anomaly scores and title grouping on small made-up inputs."""

import pytest
from monthpanel.operators.titles import occupation_title_grouping
from monthpanel.sources.csv import HeaderError, read_landed_csv


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("iso-8859-1"))


def test_latin1_csv_with_layouts(spark, tmp_path):
    # made-up landed files: two header layouts, accents, a footer line, blanks kept
    _write(tmp_path / "raw/posicao=2025-08/202508_Cadastro.csv",
           '"CPF";"CARGO";"FUNÇÃO"\n111.111.111-11;técnico ;\n(*) Valores;;\n')
    _write(tmp_path / "raw/posicao=2025-09/202509_Cadastro.csv",
           '"CPF_SERVIDOR";"DESCRIÇÃO_CARGO"\n22222222222;ANALISTA\n')
    files = [
        {"file_id": 1, "posicao": "2025-08", "file_path": "raw/posicao=2025-08/202508_Cadastro.csv",
         "layout_columns": ["cpf", "cargo", "funcao"]},
        {"file_id": 2, "posicao": "2025-09", "file_path": "raw/posicao=2025-09/202509_Cadastro.csv",
         "layout_columns": ["cpf_servidor", "descricao_cargo"]},
    ]
    rows = {(r.file_id, r.cpf, r.cargo, r.cpf_servidor, r.descricao_cargo, r.posicao)
            for r in read_landed_csv(spark, str(tmp_path), files).collect()}
    assert rows == {
        (1, "111.111.111-11", "técnico ", None, None, "2025-08"),
        (1, "(*) Valores", None, None, None, "2025-08"),
        (2, None, None, "22222222222", "ANALISTA", "2025-09"),
    }


def test_csv_escape_character_is_passed_through(spark, tmp_path):
    # made-up note file whose text quotes a word with doubled quotes
    _write(tmp_path / "raw/posicao=2025-08/202508_Observacoes.csv",
           '"CPF";"OBSERVAÇÃO"\n11111111111;"ver ""anexo"" já"\n')
    files = [{"file_id": 1, "posicao": "2025-08", "file_path": "raw/posicao=2025-08/202508_Observacoes.csv",
              "layout_columns": ["cpf", "observacao"]}]
    plain = read_landed_csv(spark, str(tmp_path), files).collect()[0].observacao
    unescaped = read_landed_csv(spark, str(tmp_path), files, escape='"').collect()[0].observacao
    assert plain != 'ver "anexo" já'
    assert unescaped == 'ver "anexo" já'


def test_csv_header_collision_is_refused(spark, tmp_path):
    # made-up file whose header repeats a name once cleaned
    _write(tmp_path / "raw/posicao=2025-08/x_Cadastro.csv", '"NOME";"Nome"\na;b\n')
    files = [{"file_id": 1, "posicao": "2025-08", "file_path": "raw/posicao=2025-08/x_Cadastro.csv",
              "layout_columns": ["nome", "nome"]}]
    with pytest.raises(HeaderError):
        read_landed_csv(spark, str(tmp_path), files).collect()


def test_title_variants_share_a_group(spark):
    # made-up registry titles: case, accent and blank variants of two titles
    titles = ["TÉCNICO EM CONTABILIDADE"] * 3 + ["tecnico em contabilidade", "Técnico  em contabilidade "] + ["MÉDICO"]
    reg = spark.createDataFrame([(t, None) for t in titles], "cargo string, descricao_cargo string")
    out = {r.occupation_text: (r.title_key, r.grupo_padrao, r.variants)
           for r in occupation_title_grouping(reg).collect()}
    assert out["tecnico em contabilidade"] == ("TECNICO EM CONTABILIDADE", "TÉCNICO EM CONTABILIDADE", 3)
    assert out["Técnico  em contabilidade "][1] == "TÉCNICO EM CONTABILIDADE"
    assert out["MÉDICO"] == ("MEDICO", "MÉDICO", 1)


def test_leave_overlap_conflicts_on_made_up_lines(spark):
    from monthpanel.operators.history import leave_overlap_conflicts

    # made-up leave lines for one month (2025-06, 30 days)
    cols = "cpf string, posicao string, descricao_do_afastamento string, " \
           "data_inicio_afastamento string, data_fim_afastamento string"
    lines = [
        # person 1: two spellings of one reason overlap each other, which is no conflict,
        # and an open line of another reason from the 20th
        ("111.111.111-11", "2025-06", "Licença Capacitação", "01/06/2025", "15/06/2025"),
        ("111.111.111-11", "2025-06", " LICENCA CAPACITACAO", "10/06/2025", "25/06/2025"),
        ("111.111.111-11", "2025-06", "Cessão", "20/06/2025", ""),
        # person 2: reasons that touch on no common day, and a line that ended in May
        ("22222222222", "2025-06", "Cessão", "01/06/2025", "10/06/2025"),
        ("22222222222", "2025-06", "Licença", "11/06/2025", "30/06/2025"),
        ("22222222222", "2025-06", "Férias", "01/05/2025", "20/05/2025"),
        # person 3: a missing reason is its own reason; an unreadable start is left out
        ("33333333333", "2025-06", None, "05/06/2025", "06/06/2025"),
        ("33333333333", "2025-06", "Licença", "06/06/2025", "09/06/2025"),
        ("33333333333", "2025-06", "Cessão", "2025-06-01", "30/06/2025"),
    ]
    got = {tuple(r) for r in leave_overlap_conflicts(spark.createDataFrame(lines, cols)).collect()}
    assert got == {
        ("11111111111", "2025-06", "LICENCA CAPACITACAO", 2, 25, 6),
        ("11111111111", "2025-06", "CESSAO", 1, 11, 6),
        ("33333333333", "2025-06", None, 1, 2, 1),
        ("33333333333", "2025-06", "LICENCA", 1, 4, 1),
    }
